{{raw_archive}}

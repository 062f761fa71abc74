{{archive_mask}}

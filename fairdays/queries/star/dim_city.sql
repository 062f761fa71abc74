{{extended_cities}}

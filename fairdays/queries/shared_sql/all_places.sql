SELECT DISTINCT city, lat, lon FROM ({{lookups}}) WHERE usable

SELECT * FROM ({{history}}) WHERE city IS NOT NULL

-- The facts of named cities, where a query has defined "facts".
SELECT * FROM facts WHERE city IS NOT NULL

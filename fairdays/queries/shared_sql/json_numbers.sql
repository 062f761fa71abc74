'BIGINT', 'UBIGINT', 'DOUBLE'

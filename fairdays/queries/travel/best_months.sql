FROM (SELECT city, printf('m%02d', month) AS cell, recommended::INT AS good FROM ({{city_history}}))
PIVOT (avg(good) FOR cell IN (
    'm01', 'm02', 'm03', 'm04', 'm05', 'm06', 'm07', 'm08', 'm09', 'm10', 'm11', 'm12'))

SELECT month,
       ['Jan', 'Fév', 'Mar', 'Avr', 'Mai', 'Juin', 'Juil', 'Août', 'Sep', 'Oct', 'Nov', 'Déc'][month]
           AS month_label,
       count(*) AS days, avg(avg_temp) AS mean_temp, avg(precipitation) AS mean_precipitation
FROM ({{history}})
GROUP BY month

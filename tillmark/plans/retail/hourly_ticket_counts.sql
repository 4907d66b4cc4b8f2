-- One store's tickets per day and hour, however paid. A ticket delivered twice counts once.
SELECT ticket_date_calc AS ticket_date,
       hour(tkt_dt) AS ticket_hour,
       count(DISTINCT bus_dat, doc_id) AS ticket_count
FROM {tickets}
WHERE db_key = :db_key
  AND str_id = :store
  AND ticket_date_calc BETWEEN :first_day AND :last_day
GROUP BY ticket_date, ticket_hour

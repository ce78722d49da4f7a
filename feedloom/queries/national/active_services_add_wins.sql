WITH dated AS (
    SELECT * FROM calendar_dates WHERE date = '20260601' AND exception_type IS NOT NULL
), running AS (
    (SELECT dataset_id, service_id FROM calendar
     WHERE monday = '1' AND start_date <= '20260601' AND '20260601' <= end_date
     EXCEPT SELECT dataset_id, service_id FROM dated)
    UNION SELECT dataset_id, service_id FROM dated WHERE exception_type = '1'
)
SELECT dataset_id, service_id,
       EXISTS (FROM dated d WHERE d.dataset_id = r.dataset_id AND d.service_id = r.service_id
                              AND exception_type = '2') AS only_legacy
FROM running r
WHERE service_id IS NOT NULL

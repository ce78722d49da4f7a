WITH weekly AS (
    SELECT dataset_id, service_id FROM calendar
    WHERE monday = '1' AND start_date <= '20260601' AND '20260601' <= end_date
), dated AS (
    SELECT * FROM calendar_dates WHERE date = '20260601'
), running AS (
    (FROM weekly UNION SELECT dataset_id, service_id FROM dated WHERE exception_type = '1')
    EXCEPT SELECT dataset_id, service_id FROM dated WHERE exception_type = '2'
)
SELECT dataset_id, service_id,
       EXISTS (FROM weekly w WHERE w.dataset_id = r.dataset_id AND w.service_id = r.service_id) AS scheduled,
       EXISTS (FROM dated d WHERE d.dataset_id = r.dataset_id AND d.service_id = r.service_id
                              AND exception_type = '1') AS added
FROM running r
WHERE service_id IS NOT NULL

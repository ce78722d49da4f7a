WITH days AS (
    SELECT DATE '2026-01-01' + range::INT AS service_date, strftime(service_date, '%Y%m%d') AS date FROM range(365)
)
(SELECT dataset_id, service_id, service_date
 FROM calendar JOIN days ON date BETWEEN start_date AND end_date
 WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)] = '1'
 UNION
 SELECT dataset_id, service_id, service_date FROM calendar_dates JOIN days USING (date) WHERE exception_type = '1')
EXCEPT
SELECT dataset_id, service_id, service_date FROM calendar_dates JOIN days USING (date) WHERE exception_type = '2'

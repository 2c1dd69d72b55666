WITH faults AS (
    SELECT DISTINCT ticket_id, merchant_id, fault_from,
        if(fault_to >= fault_from, fault_to, fault_from + INTERVAL 5 MINUTE) AS fault_to
    FROM terminal_tickets
    WHERE symptom = 'declines'
), grid AS (
    SELECT unnest([1, 10]) AS min_volume
), raised AS (
    SELECT * FROM grid JOIN ${merchant_outages} ON volume >= min_volume
), matched AS (
    SELECT * FROM raised JOIN faults USING (merchant_id) WHERE window_start <= fault_to AND window_end > fault_from
), delays AS (
    SELECT min_volume, (epoch_us(min(window_end)) - epoch_us(fault_from)) / 60e6 + 2 AS minutes
    FROM matched
    GROUP BY min_volume, ticket_id, fault_from
), counts AS (
    SELECT min_volume,
        (SELECT count(*) FROM raised WHERE min_volume = grid.min_volume) AS alerts,
        (SELECT count(DISTINCT (merchant_id, window_start)) FROM matched WHERE min_volume = grid.min_volume) AS confirmed,
        (SELECT count(*) FROM faults) AS tickets,
        (SELECT count(*) FROM delays WHERE min_volume = grid.min_volume) AS caught,
        (SELECT median(minutes) FROM delays WHERE min_volume = grid.min_volume) AS median_delay_minutes
    FROM grid
)
SELECT *, confirmed / nullif(alerts, 0) AS alert_precision, caught / nullif(tickets, 0) AS ticket_recall FROM counts

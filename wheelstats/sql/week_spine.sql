-- week_spine
SELECT CAST(range AS DATE) AS week FROM range(DATE '2024-02-26', DATE '2024-03-12', INTERVAL 7 DAY)

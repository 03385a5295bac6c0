, newest AS (
    SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY start_time DESC, run_id) AS rank
    FROM (SELECT * FROM training_runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY run_id) = 1)
)
SELECT experiment, CAST(rank AS INT) AS rank, run_id[:8] AS run_id, status, start_time,
    CAST(round_even((epoch_us(end_time) - epoch_us(start_time)) / 1000000, 0) AS BIGINT) AS duration_s,
    map_from_entries(list_transform(list_filter(coalesce(metrics, []), lambda m, i: NOT list_contains(list_transform(metrics[i + 1:], lambda n: n.name), m.name)),
        lambda m: {'k': m.name, 'v': round(m.value, 4)})) AS metrics
FROM newest WHERE rank <= 20

WITH calendar AS (
    SELECT
        snapshot_date,
        lag(snapshot_date) OVER (ORDER BY snapshot_date) AS date_before,
        lead(snapshot_date) OVER (ORDER BY snapshot_date) AS date_after
    FROM (SELECT DISTINCT snapshot_date FROM roster_snapshots)
),
steps AS (
    SELECT *, NOT EXISTS (
        FROM roster_snapshots AS earlier
        WHERE earlier.id = later.id AND earlier.snapshot_date = date_before
            AND lower(earlier.user_name) IS NOT DISTINCT FROM lower(later.user_name)
            AND earlier.active IS NOT DISTINCT FROM later.active
    ) AS starts_run
    FROM roster_snapshots AS later JOIN calendar USING (snapshot_date)
)
SELECT
    id AS user_id,
    min(snapshot_date) AS valid_from,
    last(date_after ORDER BY snapshot_date) AS valid_to,
    lower(user_name) AS email,
    active,
    count(*) AS snapshots
FROM (SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY id ORDER BY snapshot_date) AS run FROM steps)
GROUP BY id, run, email, active

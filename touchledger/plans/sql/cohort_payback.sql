-- uses: tracked_visits, spend
SELECT *, if(cost > 0, cumulative_revenue / cost, NULL) AS payback
FROM (
  SELECT *,
    sum(revenue) OVER (PARTITION BY cohort_week, utm_source ORDER BY weeks_since)::DECIMAL(28, 2)
      AS cumulative_revenue,
    (
      SELECT coalesce(sum(cost), 0)::DECIMAL(28, 2) FROM spend s
      WHERE date_trunc('week', s.date) = w.cohort_week AND s.utm_source = w.utm_source
    ) AS cost
  FROM (
    SELECT cohort_week, u.utm_source, ((e.event_ts::DATE - cohort_week) // 7)::INT AS weeks_since,
      cohort_users, count(DISTINCT user_id) AS active_users,
      coalesce(sum(e.revenue) FILTER (e.event_type IN ('signup', 'purchase')), 0)::DECIMAL(28, 2)
        AS revenue
    FROM (
      SELECT user_id, utm_source, date_trunc('week', session_start)::DATE AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week, utm_source) AS cohort_users
      FROM tracked_visits
      WHERE session_num = 1
    ) u
    JOIN web_events e USING (user_id)
    WHERE e.event_ts IS NOT NULL
    GROUP BY ALL
  ) w
)

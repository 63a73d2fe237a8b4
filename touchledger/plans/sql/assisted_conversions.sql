-- uses: touches
SELECT utm_source, utm_medium, utm_campaign,
  count(*) FILTER (opens) AS opened, count(*) FILTER (closes) AS closed,
  count(*) FILTER (assists) AS assisted,
  coalesce(sum(amount) FILTER (assists), 0)::DECIMAL(28, 2) AS assisted_revenue,
  assisted / nullif(closed, 0) AS assist_ratio
FROM (
  SELECT conversion_id, amount, utm_source, utm_medium, utm_campaign,
    bool_or(touch_order = 1) AS opens, bool_or(touch_order = total_touches) AS closes,
    bool_or(touch_order < total_touches) AS assists
  FROM touches
  GROUP BY ALL
)
GROUP BY utm_source, utm_medium, utm_campaign

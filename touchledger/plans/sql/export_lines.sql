-- The lines of both exports with their channel name and the utm values that follow from it.
SELECT *,
  coalesce(alias_of, channel) AS utm_source,
  coalesce(
    alias_medium,
    if(lower(raw_name) LIKE '%email%', 'email', NULL),
    if(lower(raw_name) LIKE '%organic%', 'organic', NULL),
    if(regexp_matches(lower(raw_name), 'influencer|social'), 'social', 'other')
  ) AS utm_medium,
  coalesce(
    nullif(trim(regexp_replace(lower(raw_name), '[^\pL\pN]+', '_', 'g'), '_'), ''),
    'unknown_campaign'
  ) AS utm_campaign
FROM (
  SELECT export_name, line_no, @field(campaign_type) AS raw_name,
    coalesce(@folded(typed), '') AS channel
  FROM (
    SELECT 'campaign_export' AS export_name, line_no, campaign_type,
      coalesce(@field(campaign_channel), @field(advertising_platform)) AS typed
    FROM campaign_export
    UNION ALL
    SELECT 'spend_export', line_no, campaign_type, @field(channel_used) FROM spend_export
  )
)
LEFT JOIN (
  -- The known sources: each with its medium and the channel names that stand for it.
  SELECT alias_of, alias_medium, unnest(names) AS channel
  FROM (
    VALUES
      ('meta', 'cpc', ['facebook', 'instagram', 'meta', 'social', 'social_media']),
      ('google', 'cpc', ['google', 'search', 'adwords', 'organic']),
      ('linkedin', 'cpc', ['linkedin']),
      ('newsletter', 'email', ['email', 'newsletter']),
      ('direct', 'direct', ['direct', '(direct)', 'none', '(none)', 'unknown', 'nan', ''])
  ) known(alias_of, alias_medium, names)
) USING (channel)

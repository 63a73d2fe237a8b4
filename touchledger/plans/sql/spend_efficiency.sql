-- uses: roi_cube
SELECT utm_campaign, cost, revenue, conversions FROM roi_cube WHERE rolled_up = 14

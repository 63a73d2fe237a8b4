-- uses: roi_cube
SELECT utm_campaign, conversions, cost, cpa FROM roi_cube WHERE rolled_up = 14

-- Position-based credit, summed spend and their ratios per day and channel.
-- uses: roi_by_model
SELECT * EXCLUDE (model) FROM roi_by_model WHERE model = 'position_based'

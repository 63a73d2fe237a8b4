-- uses: roi_cube
SELECT date, revenue, cost, roas FROM roi_cube WHERE rolled_up = 7

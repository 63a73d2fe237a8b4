-- uses: roi_cells
SELECT * FROM roi_cells WHERE date BETWEEN DATE '2021-03-01' AND DATE '2021-03-31'

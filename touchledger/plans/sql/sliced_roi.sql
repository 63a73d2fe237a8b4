-- uses: roi_cells
SELECT * FROM roi_cells
WHERE date BETWEEN DATE '2021-02-01' AND DATE '2021-03-31'
  AND utm_source IN ('google', 'meta')
  AND utm_medium = 'cpc'
  AND utm_campaign IN ('awareness', 'brand_search', 'retargeting')

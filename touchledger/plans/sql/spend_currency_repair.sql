SELECT line_no, acquisition_cost AS raw_cost, round(@number(digits), 2)::DECIMAL(18, 2) AS cost
FROM (
  SELECT *,
    if(regexp_full_match(acquisition_cost, ' *-?\$?(\d+|\d{1,3}(,\d{3})+)(\.\d+)? *'),
      regexp_replace(acquisition_cost, '[$,]', '', 'g'), NULL) AS digits
  FROM spend_export
  WHERE @field(acquisition_cost) IS NOT NULL AND @number(acquisition_cost) IS NULL
)

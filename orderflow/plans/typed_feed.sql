-- Every order_feed row cleaned, typed and given its first failure reason.
-- Cleaning trims U+0020 spaces and turns empty text into NULL; conversions
-- accept only plain notation; reason is the first failing check.
WITH cleaned AS (
  SELECT file_id, line_no,
    nullif(trim(OrderID, ' '), '') AS OrderID,
    nullif(trim(OrderDate, ' '), '') AS OrderDate,
    nullif(trim(UnitCost, ' '), '') AS UnitCost,
    nullif(trim(Price, ' '), '') AS Price,
    nullif(trim(OrderQty, ' '), '') AS OrderQty,
    nullif(trim(CostOfSales, ' '), '') AS CostOfSales,
    nullif(trim(Sales, ' '), '') AS Sales,
    nullif(trim(Profit, ' '), '') AS Profit,
    nullif(trim(Channel, ' '), '') AS Channel,
    nullif(trim(PromotionName, ' '), '') AS PromotionName,
    nullif(trim(ProductName, ' '), '') AS ProductName,
    nullif(trim(Manufacturer, ' '), '') AS Manufacturer,
    nullif(trim(ProductSubCategory, ' '), '') AS ProductSubCategory,
    nullif(trim(ProductCategory, ' '), '') AS ProductCategory,
    nullif(trim(Region, ' '), '') AS Region,
    nullif(trim(City, ' '), '') AS City,
    nullif(trim(Country, ' '), '') AS Country
  FROM order_feed
),
typed AS (
  SELECT *,
    CASE WHEN regexp_matches(OrderID, '^[+-]?[0-9]+(\.0*)?$')
      THEN TRY_CAST(regexp_extract(OrderID, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS t_OrderID,
    CASE WHEN regexp_matches(OrderDate, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
      THEN CAST(try_strptime(OrderDate, '%m/%d/%Y') AS DATE) END AS t_OrderDate,
    CASE WHEN regexp_matches(UnitCost, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(UnitCost AS DECIMAL(18,8)) END AS t_UnitCost,
    CASE WHEN regexp_matches(Price, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(Price AS DECIMAL(12,2)) END AS t_Price,
    CASE WHEN regexp_matches(OrderQty, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
      THEN TRY_CAST(TRY_CAST(OrderQty AS DECIMAL(38,0)) AS INTEGER) END AS t_OrderQty,
    CASE WHEN regexp_matches(CostOfSales, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(CostOfSales AS DECIMAL(18,8)) END AS t_CostOfSales,
    CASE WHEN regexp_matches(Sales, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(Sales AS DECIMAL(14,2)) END AS t_Sales,
    CASE WHEN regexp_matches(Profit, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(Profit AS DECIMAL(18,8)) END AS t_Profit
  FROM cleaned
),
stripped AS (
  SELECT *,
    lower(regexp_replace(OrderID, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS s_OrderID,
    lower(regexp_replace(OrderDate, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS s_OrderDate,
    lower(regexp_replace(UnitCost, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS s_UnitCost,
    lower(regexp_replace(Price, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS s_Price,
    lower(regexp_replace(OrderQty, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS s_OrderQty,
    lower(regexp_replace(CostOfSales, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS s_CostOfSales,
    lower(regexp_replace(Sales, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS s_Sales,
    lower(regexp_replace(Profit, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS s_Profit,
    lower(regexp_replace(ProductName, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS s_ProductName,
    lower(regexp_replace(Manufacturer, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS s_Manufacturer,
    lower(regexp_replace(Country, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS s_Country
  FROM typed
)
SELECT file_id, line_no,
  OrderID AS key_text,
  t_OrderID AS OrderID, t_OrderDate AS OrderDate, t_UnitCost AS UnitCost, t_Price AS Price,
  t_OrderQty AS OrderQty, t_CostOfSales AS CostOfSales, t_Sales AS Sales, t_Profit AS Profit,
  Channel, PromotionName, ProductName, Manufacturer, ProductSubCategory, ProductCategory,
  Region, City, Country,
  CASE
    WHEN OrderID IS NULL THEN 'null:OrderID'
    WHEN s_OrderID IN ('', 'nan', 'none') THEN 'placeholder:OrderID'
    WHEN OrderDate IS NULL THEN 'null:OrderDate'
    WHEN s_OrderDate IN ('', 'nan', 'none') THEN 'placeholder:OrderDate'
    WHEN UnitCost IS NULL THEN 'null:UnitCost'
    WHEN s_UnitCost IN ('', 'nan', 'none') THEN 'placeholder:UnitCost'
    WHEN Price IS NULL THEN 'null:Price'
    WHEN s_Price IN ('', 'nan', 'none') THEN 'placeholder:Price'
    WHEN OrderQty IS NULL THEN 'null:OrderQty'
    WHEN s_OrderQty IN ('', 'nan', 'none') THEN 'placeholder:OrderQty'
    WHEN CostOfSales IS NULL THEN 'null:CostOfSales'
    WHEN s_CostOfSales IN ('', 'nan', 'none') THEN 'placeholder:CostOfSales'
    WHEN Sales IS NULL THEN 'null:Sales'
    WHEN s_Sales IN ('', 'nan', 'none') THEN 'placeholder:Sales'
    WHEN Profit IS NULL THEN 'null:Profit'
    WHEN s_Profit IN ('', 'nan', 'none') THEN 'placeholder:Profit'
    WHEN ProductName IS NULL THEN 'null:ProductName'
    WHEN s_ProductName IN ('', 'nan', 'none') THEN 'placeholder:ProductName'
    WHEN Manufacturer IS NULL THEN 'null:Manufacturer'
    WHEN s_Manufacturer IN ('', 'nan', 'none') THEN 'placeholder:Manufacturer'
    WHEN Country IS NULL THEN 'null:Country'
    WHEN s_Country IN ('', 'nan', 'none') THEN 'placeholder:Country'
    WHEN t_OrderID IS NULL THEN 'bad_number:OrderID'
    WHEN t_OrderDate IS NULL THEN 'bad_date:OrderDate'
    WHEN t_UnitCost IS NULL THEN 'bad_number:UnitCost'
    WHEN t_Price IS NULL THEN 'bad_number:Price'
    WHEN t_OrderQty IS NULL THEN 'bad_number:OrderQty'
    WHEN t_CostOfSales IS NULL THEN 'bad_number:CostOfSales'
    WHEN t_Sales IS NULL THEN 'bad_number:Sales'
    WHEN t_Profit IS NULL THEN 'bad_number:Profit'
    WHEN length(Channel) > 150 THEN 'too_long:Channel'
    WHEN length(PromotionName) > 150 THEN 'too_long:PromotionName'
    WHEN length(ProductName) > 150 THEN 'too_long:ProductName'
    WHEN length(Manufacturer) > 150 THEN 'too_long:Manufacturer'
    WHEN length(ProductSubCategory) > 150 THEN 'too_long:ProductSubCategory'
    WHEN length(ProductCategory) > 150 THEN 'too_long:ProductCategory'
    WHEN length(Region) > 150 THEN 'too_long:Region'
    WHEN length(City) > 150 THEN 'too_long:City'
    WHEN length(Country) > 150 THEN 'too_long:Country'
  END AS reason,
  OrderID AS c_OrderID, OrderDate AS c_OrderDate, UnitCost AS c_UnitCost, Price AS c_Price,
  OrderQty AS c_OrderQty, CostOfSales AS c_CostOfSales, Sales AS c_Sales, Profit AS c_Profit,
  s_OrderID, s_OrderDate, s_UnitCost, s_Price, s_OrderQty, s_CostOfSales, s_Sales, s_Profit,
  s_ProductName, s_Manufacturer, s_Country
FROM stripped

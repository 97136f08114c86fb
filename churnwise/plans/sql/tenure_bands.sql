-- Half-open tenure bands with their ordinal.
SELECT customerID, tenure,
  CASE WHEN tenure >= 0 AND tenure < 12 THEN '0-1 yr' WHEN tenure >= 12 AND tenure < 24 THEN '1-2 yrs'
       WHEN tenure >= 24 AND tenure < 48 THEN '2-4 yrs' WHEN tenure >= 48 AND tenure < 72 THEN '4-6 yrs' END AS tenure_group,
  (CASE WHEN tenure >= 0 AND tenure < 12 THEN 0 WHEN tenure >= 12 AND tenure < 24 THEN 1
       WHEN tenure >= 24 AND tenure < 48 THEN 2 WHEN tenure >= 48 AND tenure < 72 THEN 3 END)::INTEGER AS band_ordinal
FROM subscribers

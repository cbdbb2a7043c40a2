SELECT churn_segment,
       count(*) FILTER (monetary_tier = 'Q1_Low') AS "Q1_Low",
       count(*) FILTER (monetary_tier = 'Q2_MidLow') AS "Q2_MidLow",
       count(*) FILTER (monetary_tier = 'Q3_MidHigh') AS "Q3_MidHigh",
       count(*) FILTER (monetary_tier = 'Q4_High') AS "Q4_High"
FROM (VALUES ('At-Risk'), ('Lapsed'), ('Lost')) stages(churn_segment) LEFT JOIN churn_candidates USING (churn_segment)
GROUP BY churn_segment

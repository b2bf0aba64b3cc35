-- People per nationality and country of residence, with the nationality's share.
WITH counts AS (
  SELECT nationality, country, COUNT(*) AS people FROM users_names_data GROUP BY ALL
)
SELECT nationality, country, people,
       people / SUM(people) OVER (PARTITION BY nationality) AS share
FROM counts

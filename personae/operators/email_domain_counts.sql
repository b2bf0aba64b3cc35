-- People and distinct lower-cased e-mails per domain (text after the last '@').
SELECT lower(regexp_extract(email, '[^@]*$')) AS domain, COUNT(*) AS people,
       COUNT(DISTINCT lower(email)) AS distinct_emails
FROM users_names_data
WHERE contains(email, '@')
GROUP BY ALL

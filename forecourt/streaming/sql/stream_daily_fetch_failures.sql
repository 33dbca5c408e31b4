SELECT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day, count(*) AS fetches,
       count(*) - count(html) AS failures, failures / fetches AS failure_rate
FROM (SELECT DISTINCT * FROM advert_pages)
GROUP BY fetch_day

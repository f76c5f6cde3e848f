-- Every readable date text of either feed, with the instant that it names.
SELECT date_text,
       try_cast(part.clock AS TIMESTAMP) - to_minutes(coalesce(
           if(part.sign = '-', -1, 1)
           * (try_cast(part.hours AS INT) * 60 + try_cast(part.minutes AS INT)), 0)) AS show_date
FROM (
    SELECT date_text, regexp_extract(
        date_text,
        '^(\d{4}-\d\d-\d\d(?:T\d\d:\d\d:\d\d(?:\.\d{1,6})?)?)(?:Z|([+-])(\d\d):(\d\d))?$',
        ['clock', 'sign', 'hours', 'minutes']) AS part
    FROM (SELECT date_text FROM detail_records UNION SELECT payload ->> '$.date' FROM responses)
)
WHERE date_text[:4] <> '0000' AND (length(part.clock) > 10 OR part.clock = date_text)
  AND date_text[12:13] < '24' AND date_text[15:16] < '60' AND date_text[18:19] < '60'
  AND part.hours < '24' AND part.minutes < '60'

-- Annual both-sexes county rows of the census and their county.
WITH labelled AS (SELECT regexp_replace(area_label, '^[\p{Zs}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\x{2028}\x{2029}]+|[\p{Zs}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\x{2028}\x{2029}]+$', '', 'g') AS label FROM census_ages),
keyed AS (
    SELECT label, regexp_replace(split_part(label, '/', 2), '^[\p{Zs}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\x{2028}\x{2029}]+|[\p{Zs}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\x{2028}\x{2029}]+$', '', 'g') AS county
    FROM labelled WHERE starts_with(label, '113年/') AND ends_with(label, '/ 性別總計')
)
SELECT label, county FROM keyed WHERE county <> '區域別總計'

-- Sum of the census columns for ages 65 to 99 and 100-plus.
SELECT area_label AS label,
    CAST(coalesce(nullif(replace(age_65, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_66, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_67, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_68, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_69, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_70, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_71, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_72, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_73, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_74, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_75, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_76, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_77, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_78, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_79, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_80, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_81, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_82, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_83, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_84, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_85, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_86, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_87, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_88, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_89, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_90, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_91, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_92, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_93, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_94, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_95, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_96, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_97, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_98, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_99, ',', ''), ''), '0') AS BIGINT)
    + CAST(coalesce(nullif(replace(age_100_plus, ',', ''), ''), '0') AS BIGINT) AS senior_population_65plus
FROM census_ages

-- Share of households per raw district and year that reported a livestock death.
WITH r AS (
  SELECT dzongkhag, year,
         (no_death_b_swiss_pure IS NOT NULL OR no_death_b_swiss_cross IS NOT NULL OR no_death_sheep IS NOT NULL
          OR no_death_pig IS NOT NULL OR no_death_mithun IS NOT NULL OR no_death_cat IS NOT NULL
          OR no_death_equine IS NOT NULL OR no_death_buffalo IS NOT NULL) AS reporting,
         coalesce(no_death_b_swiss_pure > 0 OR no_death_b_swiss_cross > 0 OR no_death_sheep > 0
          OR no_death_pig > 0 OR no_death_mithun > 0 OR no_death_cat > 0
          OR no_death_equine > 0 OR no_death_buffalo > 0, false) AS with_death
  FROM merged_survey WHERE dzongkhag IS NOT NULL
)
SELECT dzongkhag, year, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE reporting)::BIGINT AS n_reporting,
       count(*) FILTER (WHERE with_death)::BIGINT AS n_with_death,
       CASE WHEN count(*) FILTER (WHERE reporting) > 0
            THEN (count(*) FILTER (WHERE with_death))::DOUBLE / count(*) FILTER (WHERE reporting) END AS share
FROM r GROUP BY dzongkhag, year

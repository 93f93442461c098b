SELECT t.name, t.popestimate2019::BIGINT AS total, s.states_sum,
       (t.popestimate2019 - s.states_sum)::BIGINT AS difference,
       t.popest18plus2019::BIGINT AS adult_total, s.adult_sum,
       (t.popest18plus2019 - s.adult_sum)::BIGINT AS adult_difference, s.states
FROM census_population t,
     (SELECT coalesce(sum(popestimate2019), 0)::BIGINT AS states_sum,
             coalesce(sum(popest18plus2019), 0)::BIGINT AS adult_sum,
             count(*)::BIGINT AS states
      FROM census_population WHERE sumlev = '040' AND region <> 'X') s
WHERE t.sumlev = '010'

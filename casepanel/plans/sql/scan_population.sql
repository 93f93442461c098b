SELECT sumlev, region, division, state, name, popestimate2019::BIGINT AS popestimate2019,
       popest18plus2019::BIGINT AS popest18plus2019, pcnt_popest18plus::DOUBLE AS pcnt_popest18plus
FROM census_population

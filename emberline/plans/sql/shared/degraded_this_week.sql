WITH recent AS ({{this_week}}), baseline AS ({{last_week}})
{{degraded}}

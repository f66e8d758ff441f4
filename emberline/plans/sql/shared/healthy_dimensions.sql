(bool_or(eb_health = 'HEALTHY')::INTEGER
    + bool_or(response_health = 'HEALTHY')::INTEGER
    + bool_or(timeliness_health = 'HEALTHY')::INTEGER
    + bool_or(aspirational_eb_health = 'HEALTHY')::INTEGER
    + bool_or(aspirational_response_health = 'HEALTHY')::INTEGER)

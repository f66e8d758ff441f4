{{half_hour_burn}}

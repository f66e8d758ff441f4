{{four_hour_budget}}

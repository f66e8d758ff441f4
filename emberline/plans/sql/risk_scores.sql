{{risks}}

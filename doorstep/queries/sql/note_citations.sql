SELECT obs_id, country, year FROM {{citing_observations}}

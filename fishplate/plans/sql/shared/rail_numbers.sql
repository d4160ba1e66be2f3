['milepost', 'size', 'rolled_year', 'weight', 'mgt', 'age', 'cum_mgt']

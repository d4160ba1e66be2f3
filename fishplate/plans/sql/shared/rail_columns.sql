division, sub_division, prefix, milepost, track_type, track_code, side, defect_type, size, date_found, car_name,
prepared_by, curve_tang, road_master, joint_weld, rolled_year, mill, weight, mgt, age, cum_mgt

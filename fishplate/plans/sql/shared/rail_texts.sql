['division', 'sub_division', 'prefix', 'track_type', 'track_code', 'side', 'defect_type', 'car_name',
 'prepared_by', 'curve_tang', 'road_master', 'joint_weld', 'mill']

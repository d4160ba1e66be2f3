CASE WHEN defect_type IN ('TD', 'TDC', 'TDD', 'TDT') THEN 'T'
     WHEN defect_type IN ('BB', 'BHB', 'BRO') THEN 'B'
     WHEN defect_type IN ('HW', 'HWJ', 'OAW', 'SW') THEN 'W' END

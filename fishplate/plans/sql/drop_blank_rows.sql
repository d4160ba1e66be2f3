FROM rail_defects WHERE joint_weld IS DISTINCT FROM ' '

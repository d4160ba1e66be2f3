[[15, 55, 40], [8, 10, 60], [35, 20, 65], [15, 25, 20]]::DOUBLE[][]

-- uses: hole_distances
SELECT api,
       row_number() OVER (PARTITION BY api ORDER BY distance_m, other)::INTEGER AS neighbour_no,
       other AS neighbour_api,
       distance_m
FROM hole_distances
WHERE kind = 'bottom' AND other <> api AND distance_m <= 500
QUALIFY neighbour_no <= 3

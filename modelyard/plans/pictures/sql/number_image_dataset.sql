SELECT image_id, split, [value / 255 FOR value IN pixels[1:-:3] || pixels[2:-:3] || pixels[3:-:3]] AS planes,
       if(label BETWEEN 1 AND 10, [(class = label)::INT FOR class IN range(1, 11)], NULL) AS one_hot
FROM labelled_images WHERE image_set = 'numbers' AND len(pixels) = 3072

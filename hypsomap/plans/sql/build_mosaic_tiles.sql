SELECT * FROM packed_mosaic_tiles WHERE z = 0

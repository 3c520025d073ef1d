SELECT * FROM packed_mosaic_tiles

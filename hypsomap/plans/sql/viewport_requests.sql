SELECT *, concat_ws('/', '/image', z, tile_y, tile_x) AS url FROM view_tiles

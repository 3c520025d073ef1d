SELECT write_id, verdict, z, tile_y, tile_x FROM writes

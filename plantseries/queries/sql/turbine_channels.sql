-- The channel that stands for each of a turbine's first five tag columns.
-- uses: located_channels
SELECT plant_name, asset_name, cell_pos, server_name, point_name AS tag_name
FROM located_channels WHERE profile = 'wind' AND cell_pos <= 4
QUALIFY tag_order = min(tag_order) OVER (PARTITION BY plant_name, asset_name, cell_pos)

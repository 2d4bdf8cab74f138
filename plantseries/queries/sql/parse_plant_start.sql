-- uses: typed_dates
SELECT row_id, plant_start, cod FROM channel_rows JOIN typed_dates ON typed = plant_start

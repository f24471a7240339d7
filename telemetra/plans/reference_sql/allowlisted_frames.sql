-- Frames whose upper-cased sensor type is GRF or PRESSURE (the shipped allow-list).
SELECT * FROM frames WHERE upper(sensor_type) IN ('GRF', 'PRESSURE')

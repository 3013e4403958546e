-- The stop times at which the vehicle came near the stop.
-- uses: predict_stop_times
FROM predict_stop_times WHERE nearest_d < 0.005

SELECT window_start, window_end, id AS sheet_id, name,
       if(created_time BETWEEN window_start AND window_end, 'created', 'modified') AS change
FROM eligible_files
JOIN load_windows
  ON created_time BETWEEN window_start AND window_end
  OR modified_time BETWEEN window_start AND window_end

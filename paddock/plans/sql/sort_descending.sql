SELECT driver_id, driver_name, total_wins, total_podiums FROM dim_drivers

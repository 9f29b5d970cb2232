SELECT * FROM ${stream_hourly_mean}
WHERE hourly_interval + INTERVAL 1 HOUR
      <= (SELECT max(devicetimestamp) - INTERVAL '4 hours 1 second' FROM ${on_schedule_feed})

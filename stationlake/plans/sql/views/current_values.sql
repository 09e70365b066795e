-- One row for each value of a current day.
UNPIVOT current_days ON tmin, tmax, precip, snow INTO NAME element VALUE amount

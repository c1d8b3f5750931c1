SELECT * FROM (${labelled_trips}) WHERE codes_valid AND times_valid AND quantities_valid

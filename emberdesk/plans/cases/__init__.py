"""Jobs on the case records: the routing report and analyses of the movement log."""

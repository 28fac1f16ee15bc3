"""Jobs that build, refresh and reorganise stored tables."""

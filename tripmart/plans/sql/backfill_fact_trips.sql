${facts}

SELECT voters.*, line_number FROM voters JOIN {voter_pages} AS pages USING (id) WHERE page_number = 1

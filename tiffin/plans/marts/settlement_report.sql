FROM settlement

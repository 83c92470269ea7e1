from rowrelay.llm.cli import main

main()
